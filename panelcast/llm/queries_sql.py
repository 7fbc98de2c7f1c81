"""DuckDB equivalents of the parts of :mod:`.queries` that can be expressed in SQL."""

VERBATIM_LEAKS = """
SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"""

GENERIC_SECRET_COUNTS = r"""
WITH matches AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole,
            '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
        ) AS assigned,
        regexp_extract_all(whole, 'AKIA[A-Z0-9]+') AS access_keys,
        regexp_extract_all(whole, '[0-9a-f]{16,}') AS hex_runs
    FROM documents)
SELECT doc_id, len(list_filter(assigned, lambda found: len(found) >= 12)) AS n_assign,
    len(list_filter(access_keys, lambda found: len(found) >= 18)) AS n_access,
    len(hex_runs) AS n_hex
FROM matches"""

# DuckDB has no CRC-32 function, so this query computes the id's checksum bit by bit.
UNIGRAM_SCORES = r"""
WITH texts AS (
    SELECT doc_id, doc_id::VARCHAR AS digits,
        [((ascii(digits[n // 8 + 1]) >> (n % 8)) & 1)::BIGINT FOR n IN range(8 * len(digits))]
            AS bits,
        list_reduce(
            bits, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295
        ) AS register,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS lowered
    FROM documents),
tokens AS (
    SELECT doc_id, xor(register, 4294967295) % 7 = 2 AS held_out,
        unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM texts),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""

"""Text corpus preprocessing for language model training. Nothing else in panelcast imports this.

Operators read only the ``doc_id`` and ``text`` columns of a DataFrame, so extra columns never cause
name collisions. Null text is treated as an empty string, and texts are always processed in full.
"""

"""Batch jobs that write stored tables. Each can be interrupted at any point and safely rerun."""

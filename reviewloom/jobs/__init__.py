"""Batch jobs that modify a store. Each can be safely interrupted at any point and rerun."""

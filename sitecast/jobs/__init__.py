"""Jobs that write to the warehouse.

Every job can be safely rerun after an interruption. Each step writes its data before the corresponding log row,
and writes are idempotent.
"""

"""Generic relational operators the warehouse jobs are built from."""

from wardflow.operators.picks import pick_greatest, first_batch_rows, batch_order
from wardflow.operators.keys import assign_keys
from wardflow.operators.history import scd2_versions

__all__ = ["pick_greatest", "first_batch_rows", "batch_order", "assign_keys", "scd2_versions"]

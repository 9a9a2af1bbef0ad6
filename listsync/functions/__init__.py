"""Column functions: pure ``Column -> Column`` helpers built from Spark's
built-in expressions, so they stay inside whole-stage code generation."""

from listsync.functions.text import latin1, is_blank, contains_ignore_case, percent_encode
from listsync.functions.time import epoch_seconds
from listsync.functions.keys import asc_nulls_last, desc_nulls_last
from listsync.functions.responses import is_success, error_message

__all__ = ["latin1", "is_blank", "contains_ignore_case", "percent_encode", "epoch_seconds",
           "asc_nulls_last", "desc_nulls_last", "is_success", "error_message",
           ]

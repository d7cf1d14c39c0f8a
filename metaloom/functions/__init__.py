"""Column expressions shared by the operators."""

from metaloom.functions.names import qualified_name
from metaloom.functions.text import clean_description, is_blank, join_name_parts, split_list, strip_ws
from metaloom.functions.times import iso_to_millis, millis_to_iso, text_to_millis

__all__ = [
    "qualified_name", "clean_description", "is_blank", "join_name_parts", "split_list",
    "strip_ws", "iso_to_millis", "millis_to_iso", "text_to_millis",
]

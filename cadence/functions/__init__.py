"""Column expressions shared by the jobs; all run inside whole-stage codegen."""

from cadence.functions.lists import format_list, parse_list, strip_ws
from cadence.functions.numeric import finite_or_null, parse_number

__all__ = ["format_list", "parse_list", "strip_ws", "finite_or_null",
           "parse_number"]

"""Column expressions shared by every stage."""

from feelink.functions.text import (
    blank_to_null,
    bundle_file_name,
    concat_code,
    lenient_boolean,
    lenient_integer,
    like_pattern,
    name_key,
    pad_code,
    previous_month,
    render_template,
    whole_total,
)

__all__ = [
    "blank_to_null",
    "bundle_file_name",
    "concat_code",
    "lenient_boolean",
    "lenient_integer",
    "like_pattern",
    "name_key",
    "pad_code",
    "previous_month",
    "render_template",
    "whole_total",
]

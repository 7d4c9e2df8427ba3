"""Column-level building blocks (flags, dates, decoders, encoders, metrics)."""

from claimwise.functions.columns import (age_at, coerce_numeric, compare_flag, cyclical,
                                         day_span, equals_flag, f_beta, fill_unknown, flag,
                                         is_valid_date, map_lookup, membership_flag,
                                         parse_date_lenient, parse_date_strict, present_flag,
                                         ratio_or_zero, row_count_present, row_sum,
                                         safe_ratio, same_value_flag, sigmoid)

__all__ = ["age_at", "coerce_numeric", "compare_flag", "cyclical", "day_span", "equals_flag",
           "f_beta", "fill_unknown", "flag", "is_valid_date", "map_lookup", "membership_flag",
           "parse_date_lenient", "parse_date_strict", "present_flag", "ratio_or_zero",
           "row_count_present", "row_sum", "safe_ratio", "same_value_flag", "sigmoid"]

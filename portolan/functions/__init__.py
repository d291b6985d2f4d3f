"""Column expressions used across the warehouse. All are built-in Spark expressions."""

from portolan.functions.expressions import (
    MONTH_ABBREVIATIONS,
    SAS_EPOCH,
    SEASON_MONTHS,
    SEASON_MONTHS_BY_NAME,
    sas_date,
    season_of,
    stay_days,
    text_to_double,
    text_to_float,
    text_to_int,
    text_to_date,
    decode_label,
    to_int,
    to_long,
    travel_mode,
    visa_category,
    period_file_name,
    file_name_for,
    file_period,
    split_part_or_null,
    cut_state_suffix,
)

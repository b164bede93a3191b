"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from farelake.functions.columns import (
    DAYPART_CODES,
    LONG_PLACE,
    daypart,
    hour_of,
    keyed_int,
    keyed_normal,
    keyed_uniform,
    lead_band_upper,
    lead_bin_label,
    lead_bin_start,
    pad_time,
    parse_flight_date,
    short_place,
    weekday_sunday0,
)

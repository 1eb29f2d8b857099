"""Column expressions used across packrat: path rules, POSIX rewrite, digests, UTC times."""

from packrat.functions.paths import (
    COPYING_SUFFIX,
    date_folder_date,
    date_folder_prefix,
    file_extension,
    file_name,
    hidden_reason,
    is_visible,
    landing_dir,
    landing_hidden_reason,
    landing_rest,
    posix_path,
)
from packrat.functions.digests import n_bytes, sha256_hex
from packrat.functions.times import utc_date, utc_hour, seconds_between

__all__ = [
    "COPYING_SUFFIX", "date_folder_date", "date_folder_prefix", "file_extension", "file_name",
    "hidden_reason", "is_visible", "landing_dir", "landing_hidden_reason", "landing_rest",
    "posix_path", "n_bytes", "sha256_hex", "utc_date", "utc_hour", "seconds_between",
]

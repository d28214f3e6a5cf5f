"""Column -> Column functions: measure parsing, calendar keys, document text and JSON helpers."""

from permitlake.functions.calendar import (key_month, key_year, month_key, month_of, quarter_of,
                                           year_of)
from permitlake.functions.json import get_path, json_type, parse_json_text, starts_as_object
from permitlake.functions.measures import is_measure, large_measure, measure_outcome, measure_value, parse_measure
from permitlake.functions.text import (BANDS, band_label, band_of, category_of, collapse_space,
                                       drop_leading_band, first_letter, model_name, split_entries,
                                       split_sections, strip_space)

__all__ = [
    "BANDS", "band_label", "band_of", "category_of", "collapse_space", "drop_leading_band",
    "first_letter", "get_path", "is_measure", "json_type", "key_month", "key_year", "large_measure", "measure_outcome",
    "measure_value", "model_name", "month_key", "month_of", "parse_json_text", "parse_measure", "quarter_of",
    "split_entries", "split_sections", "starts_as_object", "strip_space", "year_of",
]

"""Column expressions: pure functions from Columns to a Column, all built-in."""

from lakeforge.functions.dates import day_text, iso_day, parse_order_day, utc_date
from lakeforge.functions.text import domain_of_email, joined_name

__all__ = ["day_text", "iso_day", "parse_order_day", "utc_date", "domain_of_email",
           "joined_name"]

"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from tidemark.functions.money import cents, round_div_half_away
from tidemark.functions.text import lower_trim, upper_trim, category_key

"""Text rules: URL normalisation, genre title case and e-mail address rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters (any script) and runs of everything else.
_LETTER_RUNS = r"(\p{L}+|[^\p{L}]+)"


def normalize_url(url: Column) -> Column:
    """Absolute URL: unchanged when it starts with ``http``, else ``https:`` + url."""
    return F.when(url.startswith("http"), url).otherwise(F.concat(F.lit("https:"), url))


def genre_title_case(tag: Column) -> Column:
    """Canonical genre name: each letter run gets an upper-case first letter.

    ``hip-hop/rap`` -> ``Hip-Hop/Rap``, ``r&b`` -> ``R&B``, ``80s`` -> ``80S``,
    ``children's music`` -> ``Children'S Music``.  Unlike ``initcap``, a run
    starts after any non-letter, not only after white space.
    """
    runs = F.regexp_extract_all(tag, F.lit(_LETTER_RUNS), 1)
    def title(run: Column) -> Column:
        # Upper-casing one letter may give several (German sharp s gives "SS");
        # keep the first as the capital and lower-case the rest, as title case does.
        head = F.upper(F.substring(run, 1, 1))
        return F.concat(F.substring(head, 1, 1), F.lower(F.substring(head, 2, 8)), F.lower(F.substring(run, 2, 1 << 30)))

    cased = F.transform(runs, lambda r: F.when(r.rlike(r"^\p{L}"), title(r)).otherwise(r))
    return F.when(tag.isNotNull(), F.array_join(cased, ""))


# Address rule of the sign-up form (case-sensitive as written).
FORM_EMAIL_RULE = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+\z"
# Address rule of the subscriber table's CHECK constraint (case-insensitive).
TABLE_EMAIL_RULE = r"(?i)^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def email_form_ok(email: Column) -> Column:
    return F.coalesce(email.rlike(FORM_EMAIL_RULE), F.lit(False))


def email_table_ok(email: Column) -> Column:
    return F.coalesce(email.rlike(TABLE_EMAIL_RULE), F.lit(False))


def email_valid(email: Column) -> Column:
    """An address is accepted only when it passes both rules."""
    return email_form_ok(email) & email_table_ok(email)

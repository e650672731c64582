"""Scalar Column builders shared by the analytics, research and export jobs.

Every function returns a native Spark ``Column`` so that the expression stays
inside whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Global LMS ids are this shard prefix plus the short id shown to people.
SHARD_BASE = 10720000000000000

# Term codes and the short ids of their terms (global id = SHARD_BASE + short id).
TERM_SHORT_IDS: dict[str, int] = {"2017B": 5491, "2017D": 5493, "2018B": 5497}

# A page view is a request to a course page; these URL patterns (SQL LIKE,
# case-sensitive, '_' and '%' are wildcards) define it.
PAGE_VIEW_INCLUDE = "/courses/%"
PAGE_VIEW_EXCLUDE = (
    "/courses/%/files/%module_item_id%",
    "/courses/%/files/%/inline_view",
    "/courses/%/modules/items/assignment_info",
    "/courses/%/modules/progressions",
)


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pseudonymize(value: ColumnOrName, salt: str | None = None) -> Column:
    """Lower-case hex MD5 of an id's decimal text; null stays null.

    Unsalted MD5 of a small integer can be reversed by enumeration, so the
    output is a pseudonym, not an anonymous value. Passing a secret ``salt``
    prefixes it to the text before hashing.
    """
    text = _col(value).cast("string")
    if salt is not None:
        text = F.concat(F.lit(salt), text)
    return F.md5(text)


def json_text(json: ColumnOrName, *path: str) -> Column:
    """Text of a scalar or object found ``path`` keys deep in a JSON string."""
    return F.get_json_object(_col(json), "$." + ".".join(path))


def epoch_to_timestamp(seconds_text: ColumnOrName) -> Column:
    """Epoch seconds, as text or a number, to a UTC ``timestamp_ntz``.

    Non-numeric, infinite or out-of-range values give null. The arithmetic is
    done on timestamp_ntz, so the session time zone does not matter.
    """
    text = _col(seconds_text).cast("string")
    numeric = text.rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z")
    secs = F.when(numeric, text.try_cast("double"))
    micros = F.when(~F.isnan(secs) & (F.abs(secs) < F.lit(1e13)), (secs * F.lit(1_000_000.0)).try_cast("long"))
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def empty_to_null(text: ColumnOrName) -> Column:
    """Empty text to null; other values unchanged."""
    return F.nullif(_col(text), F.lit(""))


def build_link(*parts: ColumnOrName | int) -> Column:
    """Concatenate text and ids into a URL without encoding; any null part gives null."""
    cols = [F.lit(p) if isinstance(p, int) else _col(p) for p in parts]
    return F.concat(*[c.cast("string") for c in cols])


def flag_to_int(flag: ColumnOrName) -> Column:
    """Boolean to 0/1, keeping null."""
    return _col(flag).cast("int")


def to_text(value: ColumnOrName) -> Column:
    """Any value as text: plain decimal integers, 'true'/'false', and
    'yyyy-MM-dd HH:mm:ss' timestamps with a fraction only when nonzero."""
    return _col(value).cast("string")


def first_known(*values: ColumnOrName) -> Column:
    """Null fallback: the first non-null argument."""
    return F.coalesce(*[_col(v) for v in values])


def round_cents(value: ColumnOrName) -> Column:
    """Round half up to two decimals as ``decimal(14,2)``."""
    return _col(value).cast("decimal(14,2)")


def guarded_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double, or 0 when the divisor is not positive."""
    d = _col(den)
    return F.when(d > 0, _col(num).cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def truncated_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Integer part of ``total / count`` for non-negative integer totals, as a double.

    The quotient of two integers below 2**53 is correctly rounded, so its floor
    is the exact integer part.
    """
    return F.floor(_col(total).cast("double") / _col(count).cast("double")).cast("double")


def is_page_view(url: ColumnOrName = "url") -> Column:
    """True for a request URL that counts as a course page view."""
    u = _col(url)
    cond = u.isNotNull() & u.like(PAGE_VIEW_INCLUDE)
    for pattern in PAGE_VIEW_EXCLUDE:
        cond = cond & ~u.like(pattern)
    return cond


def submission_status(state: ColumnOrName, submitted_at: ColumnOrName, due_at: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Five-way submission status; the first rule that holds decides.

    1. unsubmitted and due before ``as_of``: missing
    2. unsubmitted: unsubmitted
    3. due before submission: late
    4. submission time or due date unknown: submitted
    5. otherwise on_time (a tie is on time)

    Comparisons with null are false, so a null state skips rules 1 and 2.
    """
    st, sub, due, now = _col(state), _col(submitted_at), _col(due_at), _col(as_of)
    return (
        F.when((st == "unsubmitted") & (due < now), F.lit("missing"))
        .when(st == "unsubmitted", F.lit("unsubmitted"))
        .when(due < sub, F.lit("late"))
        .when(sub.isNull() | due.isNull(), F.lit("submitted"))
        .otherwise(F.lit("on_time"))
    )


def short_id(global_id: ColumnOrName) -> Column:
    """Short id of a global LMS id (id modulo the shard base), exact in 64 bits."""
    return F.pmod(_col(global_id).cast("long"), F.lit(SHARD_BASE))


def term_code(term_short_id: ColumnOrName) -> Column:
    """Term code of a short term id, null when the term is unknown."""
    pairs = []
    for code, sid in TERM_SHORT_IDS.items():
        pairs += [F.lit(sid).cast("long"), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), _col(term_short_id).cast("long"))


def term_id(code: ColumnOrName) -> Column:
    """Global term id of a term code, null when the code is unknown."""
    pairs = []
    for c, sid in TERM_SHORT_IDS.items():
        pairs += [F.lit(c), F.lit(SHARD_BASE + sid).cast("long")]
    return F.try_element_at(F.create_map(*pairs), _col(code))

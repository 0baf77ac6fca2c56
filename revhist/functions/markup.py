"""Column expressions that pull elements out of XML-like markup.

Matching follows the dump loader's lenient rules rather than a real XML parser:

* an element named ``N`` is ``<N``, any characters other than ``>``, ``>``, then at
  least one character (newlines included, as few as possible), then ``</N>``;
* a tag whose name merely *starts with* ``N`` also matches, and depth is ignored, so
  the first ``id`` of a page without its own id is its first revision's id;
* because the content needs one character, an empty element runs on to the next
  closing tag of that name;
* text is returned as written: not trimmed, entities such as ``&amp;`` not decoded.

Every helper compiles to a built-in regular-expression expression, so it runs
inside the JVM with the pattern compiled once per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    """Quote an element name for a Java (and RE2) regular expression."""
    if "\\E" in name:
        return "".join("\\" + c if not c.isalnum() else c for c in name)
    return "\\Q" + name + "\\E"


def element_pattern(name: str) -> str:
    """Pattern matching a whole element ``name``, tags included."""
    q = _quote(name)
    return "(?s)<" + q + "[^>]*?>.+?</" + q + ">"


def element_text_pattern(name: str) -> str:
    """Pattern whose first group is the inner text of an element ``name``."""
    q = _quote(name)
    return "(?s)<" + q + "[^>]*?>(.+?)</" + q + ">"


def elements(markup: Column, name: str) -> Column:
    """All non-overlapping elements ``name`` of ``markup``, in document order."""
    return F.regexp_extract_all(markup, F.lit(element_pattern(name)), 0)


def element_text(markup: Column, name: str) -> Column:
    """Inner text of the first element ``name`` at any depth, or ``""``."""
    return F.regexp_extract(markup, element_text_pattern(name), 1)


def has_element(markup: Column, name: str) -> Column:
    """True when ``markup`` holds at least one complete element ``name``."""
    return markup.rlike(element_pattern(name))


def explode_elements(records: DataFrame, name: str, markup: str = "value") -> DataFrame:
    """``records`` with each element ``name`` of their markup as a row: its ``pos`` and ``element``."""
    kept = [c for c in records.columns if c != markup]
    found = records.select(*kept, F.posexplode_outer(elements(F.col(markup), name)).alias("pos", "element"))
    return found.where(F.col("pos").isNotNull())


def with_element_text(records: DataFrame, names: Sequence[str], markup: str = "value") -> DataFrame:
    """``records`` with a column for each of ``names`` instead of their markup: the first such element's text."""
    kept = [c for c in records.columns if c != markup]
    return records.select(*kept, *[element_text(F.col(markup), name).alias(name) for name in names])

"""Small dumps and file helpers for the tests."""

from __future__ import annotations

import os

# Two small page-history dumps with answers worked out by hand. All names, ids and
# texts are made up for the tests.
DUMP_A = """<mediawiki>
  <siteinfo><sitename>Fixture</sitename></siteinfo>
  <page>
    <title>Alpha</title><id>1</id>
    <revision><id>101</id><timestamp>2012-06-01T00:00:00Z</timestamp>
      <contributor><username>ann</username><id>7</id></contributor></revision>
    <revision><id>102</id><parentid>101</parentid><timestamp>2013-06-01T00:00:00Z</timestamp>
      <contributor><username>ann</username><id>7</id></contributor></revision>
    <revision><id>103</id><timestamp>2013-07-01T00:00:00Z</timestamp>
      <contributor><ip>192.0.2.1</ip></contributor></revision>
    <revision><id>104</id><timestamp>2014-06-01T00:00:00Z</timestamp>
      <contributor><username>bo</username><id>8</id></contributor></revision>
  </page>
  <page>
    <title>R&amp;D</title><id>2</id>
    <revision><id>201</id><timestamp>2014-03-01T00:00:00Z</timestamp>
      <contributor><username>ann</username><id>7</id></contributor></revision>
    <revision><id>202</id><timestamp>2011-03-01T00:00:00Z</timestamp>
      <contributor deleted="deleted" /></revision>
  </page>
  <page><title>Empty</title><id>3</id></page>
  <page>
    <title>Gamma</title><id>4</id>
    <revision><id>401</id><timestamp>2013-12-31T23:30:00Z</timestamp>
      <contributor><username>cy</username><id>9</id></contributor></revision>
  </page>
</mediawiki>
"""

DUMP_B = """<mediawiki>
  <page>
    <title>Delta</title><id>5</id>
    <revision><id>501</id><timestamp>2013-02-01T00:00:00Z</timestamp>
      <contributor><username>ann</username><id>7</id></contributor></revision>
    <revision><id>502</id><timestamp>2013-03-01T00:00:00Z</timestamp>
      <contributor><username>bo</username><id>8</id></contributor></revision>
    <revision><id>503</id><timestamp>2014-04-01T00:00:00Z</timestamp>
      <contributor deleted="deleted" /></revision>
    <revision><id>504</id><timestamp>2015-05-01T00:00:00Z</timestamp>
      <contributor><username>dee</username><id>10</id></contributor></revision>
  </page>
</mediawiki>
"""


def write_file(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def table_dir() -> str:
    """Folder holding one scale of the stored tables, from ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def page(title: str, aid: int | None, revisions: list[dict]) -> str:
    """A page element; each revision has ``rid``, ``ts``, ``by``, and maybe ``text`` and ``sha1``."""
    parts = [f"<title>{title}</title>" + (f"<id>{aid}</id>" if aid is not None else "")]
    for r in revisions:
        extra = "".join(f"<{name}>{r[name]}</{name}>" for name in ("text", "sha1") if r.get(name))
        parts.append(f"<revision><id>{r['rid']}</id><timestamp>{r['ts']}</timestamp><contributor><username>{r['by']}</username></contributor>{extra}</revision>")
    return "<page>" + "".join(parts) + "</page>"

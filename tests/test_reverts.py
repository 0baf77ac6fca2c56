"""Identity reverts on a made-up dump, against a brute-force scan."""

from __future__ import annotations

import random

from small_dumps import write_file
from revhist.operators.activity import identity_reverts
from revhist.sources import dumps


def _dump(rnd: random.Random) -> tuple[str, list]:
    # Made-up pages whose revisions cycle through a few contents, so some restore older ones.
    pages, expected = [], []
    rid = 1
    for aid in range(1, 30):
        hashes, revs = [], []
        for pos in range(rnd.randint(1, 12)):
            h = rnd.choice(["a1", "b2", "c3", "d4", ""])
            revs.append(
                f"<revision><id>{rid}</id><timestamp>2013-01-{pos + 1:02d}T00:00:00Z</timestamp>"
                f"<contributor><username>u{rnd.randint(1, 4)}</username></contributor><sha1>{h}</sha1></revision>"
                if h else
                f"<revision><id>{rid}</id><timestamp>2013-01-{pos + 1:02d}T00:00:00Z</timestamp>"
                f"<contributor><ip>192.0.2.{rnd.randint(1, 4)}</ip></contributor></revision>"
            )
            hashes.append((h, rid))
            rid += 1
        for i, (h, r) in enumerate(hashes):
            if not h or i == 0 or hashes[i - 1][0] == h:
                continue
            earlier = [j for j in range(i - 1) if hashes[j][0] == h]
            if earlier:
                j = earlier[0]
                expected.append((aid, r, hashes[j][1], i - j - 1))
        pages.append(f"<page><title>P{aid}</title><id>{aid}</id>{''.join(revs)}</page>")
    return "<mediawiki>" + "".join(pages) + "</mediawiki>", expected


def test_identity_reverts_match_brute_force(spark, scratch):
    text, expected = _dump(random.Random(4))
    path = write_file(scratch, "reverts/d.xml", text)
    revs = dumps.load_revisions(spark, path, extra=("sha1",), page_key=True)
    got = sorted((r.aid, r.rid, r.reverted_to_rid, r.undone) for r in identity_reverts(revs).collect())
    assert got == sorted(expected)
    assert expected

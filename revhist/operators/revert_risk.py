"""How likely a revision is to be undone, learnt from the revisions that were.

Each revision is described by itself and by the earlier ones of its article: who wrote it and
how that contributor's earlier revisions fared there, how the text's size changed, and whether
others are being undone at the moment. Nothing later is looked at, so a revision can be scored
as soon as it is saved. Boosted trees learn from articles whose ``aid`` isn't divisible by 5; the
others are held out, so that the model can be judged on pages it never saw.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revhist.functions.lineage import stage
from revhist.operators.reverts import in_time_order, undone_before

FEATURES = (
    "anonymous", "own_revisions", "own_undone_share", "undoes", "undoes_own", "size", "size_change", "unchanged",
    "hours_since_last", "article_revisions", "lately_undone",
)

_ADDRESS = re.compile(r"[0-9.]+|[0-9A-Fa-f:]*:[0-9A-Fa-f:.]*|")


def held_out(aid: Column) -> Column:
    return F.pmod(aid, F.lit(5)) == 0


def describe(
    contributors: Sequence[str], hashes: Sequence[str], sizes: Sequence[int], times: Sequence[float]
) -> tuple[list[int], list[tuple[float, ...]]]:
    """For an article's revisions in order: 1 for those undone later, and the features of each.

    ``times`` are in seconds. Every revision is undone at most once here, so the work grows with
    the number of revisions.
    """
    undone, rows = [0] * len(hashes), []
    standing: list[int] = []  # places of revisions that nothing has undone so far
    written, lost = Counter(), Counter()
    lately = 0.0
    for place, (contributor, restored) in enumerate(zip(contributors, undone_before(hashes))):
        removed = own = 0
        while standing and standing[-1] > restored:
            gone = standing.pop()
            undone[gone] = 1
            lost[contributors[gone]] += 1
            removed += 1
            own += contributors[gone] == contributor
        before = place - 1 if place else 0
        lately = 0.7 * lately + (removed > 0)
        rows.append((
            float(_ADDRESS.fullmatch(contributor) is not None),
            math.log1p(written[contributor]),
            (lost[contributor] + 0.1) / (written[contributor] + 1),
            math.log1p(removed),
            float(own > 0),
            math.log1p(sizes[place]),
            math.log1p(sizes[place]) - math.log1p(sizes[before]),
            float(place > 0 and hashes[place] == hashes[before]),
            math.log1p(max(0.0, times[place] - times[before]) / 3600),
            math.log1p(place),
            lately,
        ))
        written[contributor] += 1
        standing.append(place)
    return undone, rows


def revision_features(articles: DataFrame) -> DataFrame:
    """``aid, title, rid, ts, undone`` and the features of every revision.

    ``articles`` are loaded with their revisions' ``sha1`` and ``text``; only the text's length is used.
    """
    ordered = articles.select("aid", "title", in_time_order(F.col("revisions")).alias("r"))
    ordered = ordered.select(
        "aid", "title", F.col("r.revision.rid").alias("rids"), F.col("r.ts").alias("times"),
        F.col("r.revision.contributor").alias("contributors"), F.col("r.revision.sha1").alias("hashes"),
        F.transform("r", lambda x: F.length(x["revision"]["text"])).alias("sizes"),
    )
    schema = "aid bigint, title string, rid bigint, ts timestamp, undone int, " + ", ".join(f"{f} double" for f in FEATURES)
    names = ["aid", "title", "rid", "ts", "undone", *FEATURES]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for aid, title, rids, times, contributors, hashes, sizes in zip(*batch.columns):
                n = len(rids)
                if not n:
                    continue
                moments = times.values
                seconds = [(x or 0) / 1e6 for x in moments.cast(pa.int64()).to_pylist()]
                undone, rows = describe(contributors.as_py(), hashes.as_py(), sizes.as_py(), seconds)
                columns = [pa.repeat(aid, n), pa.repeat(title, n), rids.values, moments, pa.array(undone, pa.int32())]
                yield pa.record_batch([*columns, *(pa.array(c, pa.float64()) for c in zip(*rows))], names)

    return ordered.mapInArrow(find, schema)


def revert_risk(articles: DataFrame) -> DataFrame:
    """``aid, title, rid, ts, undone, risk``: one row for each revision, ``risk`` from 0 to 1.

    Where the articles to learn from hold no undone revision, or no other, all risks are their share.
    """
    features = stage(revision_features(articles), "revision-features")
    learnt = features.where(~held_out(F.col("aid")))
    share = learnt.agg(F.avg("undone")).first()[0] or 0.0
    kept = ["aid", "title", "rid", "ts", "undone"]
    if share in (0.0, 1.0):
        return features.select(*kept, F.lit(share).alias("risk"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(labelCol="undone", maxDepth=3, maxIter=15, stepSize=0.2, minInstancesPerNode=20, seed=1)
    model = trees.fit(vectors.transform(learnt.select("undone", *FEATURES)))
    scored = model.transform(vectors.transform(features))
    return scored.select(*kept, vector_to_array("probability")[1].alias("risk"))

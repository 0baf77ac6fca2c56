"""revhist: wiki page-history analytics on Spark.

Load MediaWiki XML page-history dumps into articles and revisions
(:mod:`revhist.sources`), ask questions of them (:mod:`revhist.operators`,
:mod:`revhist.plans`), export them (:mod:`revhist.sinks`) and keep them current
from a change feed (:mod:`revhist.streaming`).
"""

__version__ = "0.1.0"

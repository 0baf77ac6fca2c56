"""Forgetting a person: dump files stay as they were but for the name. All names and pages are made up."""

from __future__ import annotations

import bz2
import glob
import os
import re

from revhist.plans import forgetting
from small_dumps import DUMP_A, write_file

ELEMENT = "<contributor>\n <username>{}</username><id>7</id></contributor>"


def _text(n: int) -> str:
    people = ["Ann &amp; Co", "ann &amp; Co", "Ann &amp; Co 2", "bo"]
    revisions = [f"<revision><id>{k}</id>{ELEMENT.format(people[k % 4])}<comment>Ann &amp; Co, ü{k}</comment></revision>" for k in range(n)]
    return f"<mediawiki>\n<page><title>Ann &amp; Co</title>{''.join(revisions)}</page>\n</mediawiki>\n"


def test_changed_files_equal_a_plain_replacement(spark, scratch):
    cut = _text(9)[:-60]  # ends inside a page
    files = {"a/long one.xml": _text(4000), "a/cut.xml": cut, "other.xml": DUMP_A, "none.xml": "<mediawiki>\n</mediawiki>"}
    for name, text in files.items():
        write_file(f"{scratch}/dump", name, text)
    with bz2.open(f"{scratch}/dump/packed.xml.bz2", "wt", encoding="utf-8") as packed:
        packed.write(_text(50))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")  # several splits in the long file
    try:
        hidden = {os.path.basename(r.file): r.hidden for r in forgetting.forget_in_dumps(spark, f"{scratch}/dump", "Ann & Co", f"{scratch}/new").collect()}
        again = forgetting.forget_in_dumps(spark, f"{scratch}/new", "Ann & Co", f"{scratch}/newer").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert hidden == {"long%20one.xml": 1000, "cut.xml": 3, "other.xml": 0, "none.xml": 0, "packed.xml.bz2": 13}
    written = {os.path.relpath(p, f"{scratch}/new") for p in glob.glob(f"{scratch}/new/**/*", recursive=True) if os.path.isfile(p)}
    assert written == {"a/long one.xml", "a/cut.xml", "packed.xml.bz2"}
    plain = lambda text: re.sub(re.escape(ELEMENT.format("Ann &amp; Co")), '<contributor deleted="deleted" />', text)
    for name in ("a/long one.xml", "a/cut.xml"):
        with open(f"{scratch}/new/{name}", encoding="utf-8") as file:
            assert file.read() == plain(files[name])
    with bz2.open(f"{scratch}/new/packed.xml.bz2", "rt", encoding="utf-8") as packed:
        assert packed.read() == plain(_text(50))
    assert len(again) == 3 and all(r.hidden == 0 for r in again) and not os.path.exists(f"{scratch}/newer")


def test_tables_lose_the_person_alone(spark, scratch):
    write_file(f"{scratch}/dump", "a.xml", DUMP_A)
    feed = spark.createDataFrame([("ann", None, 7, "x"), ("Ann", None, 8, "ann"), (None, "192.0.2.1", 0, None)], "user_name string, user_ip string, user_id bigint, comment string")
    flags = spark.createDataFrame([("bo", 1), (None, 0)], "user_name string, is_bot int")
    found = forgetting.forget_contributor(spark, [f"{scratch}/dump"], feed, flags, "ann", f"{scratch}/new")
    assert {os.path.basename(r.source): r.hidden for r in found.collect()} == {"a.xml": 3, "revision_feed": 1, "account_flags": 0}
    rows = {tuple(r) for r in spark.read.parquet(f"{scratch}/new/revision_feed").collect()}
    assert rows == {(None, None, None, "x"), ("Ann", None, 8, "ann"), (None, "192.0.2.1", 0, None)}
    assert not os.path.exists(f"{scratch}/new/account_flags")
    assert [r.user_name for r in forgetting.forget_in_labels(flags, "bo").collect()] == [None]

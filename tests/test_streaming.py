"""Streams over the login log equal the batch results, across a restart."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from dormancy.operators.activity import last_login_per_name, logins_since_notice
from dormancy.operators.ledger import ledger_state
from dormancy.policy import Policy
from dormancy.sources.store import new_store_root
from dormancy.sources.tables import load_tables
from dormancy.streaming.activity import stream_last_activity, stream_pending_logins

P = Policy(as_of=datetime(2026, 7, 1))


def canonical(df):
    return sorted(tuple(r) for r in df.collect())


def split_log(spark, logins):
    """Two arrival batches of the log: even and odd rows of a hash split."""
    src = tempfile.mkdtemp(prefix="dormancy-stream-src-")
    tagged = logins.withColumn("__h", F.abs(F.hash("userid", "loginstamp")) % 2)
    first = tagged.where("__h = 0").drop("__h")
    second = tagged.where("__h = 1").drop("__h")
    return src, first, second


def test_last_activity_stream_survives_a_restart(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    src, first, second = split_log(spark, t.logins)
    root = new_store_root(spark, "test-stream")
    first.repartition(3).write.mode("append").parquet(src)
    partial = stream_last_activity(spark, src, root, P, max_files_per_trigger=1)
    assert canonical(partial) == canonical(last_login_per_name(first, P))
    second.repartition(2).write.mode("append").parquet(src)
    final = stream_last_activity(spark, src, root, P, max_files_per_trigger=1)
    assert canonical(final) == canonical(last_login_per_name(t.logins, P))


def test_pending_login_stream_equals_batch(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    pending = ledger_state(t.ledger).where("status = 'pending' AND deadline IS NOT NULL").select("entity_id", "deadline")
    src, first, second = split_log(spark, t.logins)
    root = new_store_root(spark, "test-stream")
    first.write.mode("append").parquet(src)
    stream_pending_logins(spark, src, root, pending, t.connections, P)
    second.write.mode("append").parquet(src)
    got = stream_pending_logins(spark, src, root, pending, t.connections, P)
    assert canonical(got) == canonical(logins_since_notice(pending, t.connections, t.logins, P))

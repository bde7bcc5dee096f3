"""Host and process resource reports over collected samples.

"Latest sample" per host or drive is a ``max_by`` aggregate, which keeps one
candidate per key and partition before the shuffle. Top-k per sample
instant is a ranked window with a limit, which Spark plans with a
per-partition group limit ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.numfmt import with_unit
from cadence.functions.text import command_text
from cadence.sources.tables import deal_rows

GIB = 1024.0 ** 3
MIB = 1024.0 ** 2
KIB = 1024.0


def latest_per(df: DataFrame, keys: list[str], order: str = "sampled_at") -> DataFrame:
    """The row with the greatest ``order`` per key (identical copies count once)."""
    others = [c for c in df.columns if c not in keys]
    latest = F.max_by(F.struct(*others), F.col(order))
    return df.groupBy(*keys).agg(latest.alias("_l")).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in others])


def metrics_report(latest: DataFrame, network_unit: str = "MB") -> DataFrame:
    """Format one sample per host: percentages, memory in GB, cumulative network."""
    if network_unit not in ("KB", "MB"):
        raise ValueError("network_unit must be 'KB' or 'MB'")

    def pct(c: str):
        return with_unit(F.col(c), 1, "%")

    def gb(c: str):
        return with_unit(F.col(c) / GIB, 2, " GB")

    def net(c: str):
        if network_unit == "KB":
            return with_unit(F.col(c) / KIB, 2, " KB", grouping=True)
        return with_unit(F.col(c) / MIB, 2, " MB")

    return latest.select(
        "host", "sampled_at",
        pct("cpu_pct").alias("cpu"), pct("mem_pct").alias("memory"), pct("disk_pct").alias("disk"),
        gb("mem_total").alias("mem_total"), gb("mem_used").alias("mem_used"),
        gb("mem_available").alias("mem_available"),
        net("net_recv").alias("net_recv"), net("net_sent").alias("net_sent"),
    )


def host_metrics_report(host_samples: DataFrame, network_unit: str = "MB") -> DataFrame:
    """Formatted resource summary of each host's latest sample."""
    return metrics_report(latest_per(host_samples, ["host"]), network_unit)


def memory_breakdown(host_samples: DataFrame) -> DataFrame:
    """Latest memory per host in long form: total, used, free in GB with shares of the total."""
    latest = latest_per(host_samples.select("host", "sampled_at", "mem_total", "mem_used", "mem_available"), ["host"])
    total = F.col("mem_total")
    parts = [("total", total), ("used", F.col("mem_used")), ("free", F.col("mem_available"))]
    rows = [
        F.struct(
            F.lit(name).alias("part"),
            (value / GIB).alias("gb"),
            (F.lit(100.0) if name == "total" else F.try_divide(value * 100.0, total)).alias("share_pct"),
        )
        for name, value in parts
    ]
    out = latest.select("host", "sampled_at", "mem_total", F.explode(F.array(*rows)).alias("r"))
    return out.select(
        "host", "sampled_at", "r.part", "r.gb",
        F.when(F.col("mem_total") != 0, F.col("r.share_pct")).alias("share_pct"),
    )


def disk_utilization(disk_samples: DataFrame) -> DataFrame:
    """Latest used share of every drive of every host (NULL for empty or unknown sizes)."""
    latest = latest_per(disk_samples.select("host", "drive", "sampled_at", "total_gb", "used_gb"), ["host", "drive"])
    used_pct = F.when(F.col("total_gb") != 0, F.col("used_gb") * 100.0 / F.col("total_gb"))
    return latest.select("host", "drive", "sampled_at", "total_gb", "used_gb", used_pct.alias("used_pct"))


# Neighbouring rows that stay together when samples are dealt out.
NEIGHBOURS = 25_000


def _top_k(samples: DataFrame, metric, k: int) -> DataFrame:
    """The ``k`` rows of each host and instant with the greatest ``metric``, with their ``rank``.

    Every part sorts its rows to cut them to ``k`` per instant, and the parts
    of a stored table grow with it. So the rows are first dealt into parts of
    bounded size, in runs of neighbours: an instant's samples are mostly
    stored together and are still cut before they are gathered by instant,
    and an instant with very many processes spreads over several parts.
    """
    place = F.floor(F.monotonically_increasing_id() / NEIGHBOURS)
    samples = deal_rows(samples.withColumn("_place", place), "_place").drop("_place")
    w = Window.partitionBy("host", "sampled_at").orderBy(F.desc(metric), F.asc("pid"))
    return samples.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_cpu_processes(process_samples: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest processes by CPU per host and sample instant (NULL ranked as 0)."""
    cpu = F.coalesce(F.col("cpu_pct"), F.lit(0.0))
    base = process_samples.select("host", "sampled_at", "pid", "name", "cmdline", cpu.alias("_cpu"))
    top = _top_k(base, "_cpu", k)
    # The command text is built for the kept rows only.
    return top.select(
        "host", "sampled_at", F.col("rank").cast("int").alias("rank"), "pid", "name",
        F.round("_cpu", 1).alias("cpu_pct"), command_text(F.col("cmdline"), F.col("name")).alias("command"),
    )


def top_memory_processes(process_samples: DataFrame, k: int = 5, by: str = "rss") -> DataFrame:
    """The ``k`` largest processes by resident memory (MB) or memory percent."""
    if by == "rss":
        metric = F.coalesce(F.col("rss_bytes"), F.lit(0)).cast("double")
        value = F.round(F.col("_m") / MIB, 2)
    elif by == "percent":
        metric = F.coalesce(F.col("mem_pct"), F.lit(0.0))
        value = F.round(F.col("_m"), 1)
    else:
        raise ValueError("by must be 'rss' or 'percent'")
    base = process_samples.select("host", "sampled_at", "pid", "name", metric.alias("_m"))
    top = _top_k(base, "_m", k)
    return top.select(
        "host", "sampled_at", F.col("rank").cast("int").alias("rank"), "pid", "name", value.alias("value")
    )


def latest_cpu_samples(host_samples: DataFrame, n: int = 5) -> DataFrame:
    """Each host's ``n`` newest distinct samples, ranked 1 for the newest.

    A dense rank limited to ``n`` is cut per partition before the shuffle;
    identical copies share a rank and are collapsed afterwards, on at most
    ``n`` timestamps per host.
    """
    w = Window.partitionBy("host").orderBy(F.desc("sampled_at"))
    ranked = host_samples.select("host", "sampled_at", "cpu_pct").withColumn("rank", F.dense_rank().over(w))
    top = ranked.filter(F.col("rank") <= n).dropDuplicates(["host", "sampled_at"])
    return top.select("host", F.col("rank").cast("int").alias("rank"), "sampled_at", "cpu_pct")


def host_cpu_hourly(host_samples: DataFrame) -> DataFrame:
    """Per host and hour: distinct samples, samples with CPU, mean and largest CPU."""
    once = host_samples.select("host", "sampled_at", "cpu_pct").dropDuplicates(["host", "sampled_at"])
    return once.groupBy("host", F.date_trunc("hour", "sampled_at").alias("hour")).agg(
        F.count("*").alias("samples"),
        F.count("cpu_pct").alias("cpu_samples"),
        F.avg("cpu_pct").alias("avg_cpu"),
        F.max("cpu_pct").alias("max_cpu"),
    )


def process_commands(process_samples: DataFrame) -> DataFrame:
    """Readable command text for every sampled process."""
    return process_samples.select(
        "host", "sampled_at", "pid", command_text(F.col("cmdline"), F.col("name")).alias("command")
    )


def search_processes(process_samples: DataFrame, needle: str = "py") -> DataFrame:
    """Samples whose non-empty command line, joined with spaces, contains ``needle``."""
    joined = F.array_join(F.col("cmdline"), " ")
    found = process_samples.filter((F.size("cmdline") > 0) & joined.contains(needle))
    return found.select("host", "sampled_at", "pid", "name", joined.alias("command"))


def _traffic_within(counter: str) -> list:
    """Aggregates of one host and day: traffic between its samples, and its first and last reading."""
    reading, before = F.col(counter), F.last(counter, ignorenulls=True).over(
        Window.partitionBy("host", "day").orderBy("sampled_at").rowsBetween(Window.unboundedPreceding, -1))
    return [_traffic(before, reading).alias(f"{counter}_added"),
            F.when(reading.isNotNull(), F.col("sampled_at")).alias(f"{counter}_at")]


def _traffic(before, reading):
    """What a counter grew by between two readings; after a restart it counts from zero."""
    return F.when(reading >= before, reading - before).when(reading < before, reading)


def daily_network_traffic(samples: DataFrame) -> DataFrame:
    """Bytes received and sent per host and day, from counters that restart at every boot.

    Readings are compared inside each day first, and only the first and last
    reading of a day are compared across days, so a host with very many
    samples is spread over its days.
    """
    counters = {"net_recv": "received_bytes", "net_sent": "sent_bytes"}
    rows = samples.select("host", "sampled_at", *counters).distinct().withColumn("day", F.to_date("sampled_at"))
    rows = rows.select("*", *(c for name in counters for c in _traffic_within(name)))
    days = rows.groupBy("host", "day").agg(*(a for c in counters for a in (
        F.sum(f"{c}_added").alias(f"{c}_added"),
        F.min_by(c, f"{c}_at").alias(f"{c}_first"), F.max_by(c, f"{c}_at").alias(f"{c}_last"))))
    earlier = Window.partitionBy("host").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("host", "day", *(
        (F.coalesce(f"{c}_added", F.lit(0))
         + F.coalesce(_traffic(F.last(f"{c}_last", ignorenulls=True).over(earlier), F.col(f"{c}_first")), F.lit(0))
         ).cast("bigint").alias(name) for c, name in counters.items()))

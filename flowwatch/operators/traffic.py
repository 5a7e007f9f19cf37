"""Connection records built from packet headers, and their traffic features.

A conversation is a protocol plus an unordered pair of endpoints (address,
port); it splits into connections at idle gaps of more than 60 seconds. The
sender of a connection's first packet is its source. Packets are summed up per
minute-long slice of each conversation, and gaps are found between slices, so even one
conversation holding a third of all packets is spread over many tasks.

The traffic features look back over recent connections of the same host or
service. Both keys are badly skewed in real traffic (one web server or
``http`` can hold a third of all connections), so the two-second features
partition by key *and* by a time bucket, and copy the last two seconds of
each bucket into the next as a halo: every window still sees all its rows,
but no task ever holds a hot key's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from flowwatch.functions.columns import MICROS_PER_SECOND, safe_ratio, seconds_between
from flowwatch.operators.ordering import SLICE_MICROS, positions_within, with_halo_buckets
from flowwatch.schema import HOST_FEATURES, TIME_FEATURES

CONNECTION_COLUMNS = [
    "conn_id", "start_time", "end_time", "protocol", "src_ip", "src_port", "dst_ip", "dst_port",
    "service", "flag", "duration", "src_bytes", "dst_bytes", "land", "wrong_fragment", "urgent",
    "packets",
]

SYN, RST, ACK, URG = 2, 4, 16, 32


def _flags(bits: int) -> Column:
    return F.coalesce(F.col("tcp_flags"), F.lit(0)).bitwiseAND(bits) == bits


def _endpoint(ip: str, port: str) -> Column:
    return F.struct(F.col(ip).alias("ip"), F.coalesce(F.col(port), F.lit(0)).alias("port"))


def connection_features(clean: DataFrame, port_services: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Groups cleaned packets into two-way connections with the six basic
    features, the service of the destination port and the handshake state.

    No slice is longer than the gap, so all packets of a conversation's slice are
    in one connection. They are summed up first, and only these sums are put in order."""
    gap = gap_seconds * MICROS_PER_SECOND
    p = clean.withColumns({
        "a": _endpoint("src_ip", "src_port"), "b": _endpoint("dst_ip", "dst_port"), "t": F.unix_micros("event_time"),
    }).filter(F.col("t").isNotNull())
    p = p.withColumns({
        "lo": F.least("a", "b"), "hi": F.greatest("a", "b"), "slice": F.floor(F.col("t") / max(1, min(gap, SLICE_MICROS))),
    }).withColumn("from_lo", F.col("a") == F.col("lo"))
    from_lo = F.col("from_lo")
    slices = p.groupBy("protocol", "lo", "hi", "slice").agg(
        F.min(F.struct("t", "packet_id", "from_lo")).alias("first"),
        F.max("t").alias("last_t"),
        F.sum(F.when(from_lo, F.col("payload_len")).otherwise(0)).alias("bytes_lo"),
        F.sum(F.when(~from_lo, F.col("payload_len")).otherwise(0)).alias("bytes_hi"),
        F.count(F.when(from_lo, 1)).alias("sent_lo"),
        F.count(F.when(~from_lo, 1)).alias("sent_hi"),
        F.max(from_lo & _flags(RST)).alias("rst_lo"),
        F.max(~from_lo & _flags(RST)).alias("rst_hi"),
        F.max(from_lo & _flags(SYN | ACK)).alias("synack_lo"),
        F.max(~from_lo & _flags(SYN | ACK)).alias("synack_hi"),
        F.count(F.when(F.col("bad_fragment"), 1)).alias("wrong_fragment"),
        F.count(F.when(_flags(URG), 1)).alias("urgent"),
    )
    in_order = Window.partitionBy("protocol", "lo", "hi").orderBy("slice")
    begins = F.coalesce(F.col("first.t") - F.lag("last_t").over(in_order) > gap, F.lit(True))
    slices = slices.withColumn("begins", begins.cast("int")).withColumn("seq", F.sum("begins").over(in_order))
    sums = ["bytes_lo", "bytes_hi", "sent_lo", "sent_hi", "wrong_fragment", "urgent"]
    conns = slices.groupBy("protocol", "lo", "hi", "seq").agg(
        F.min("first").alias("first"),
        F.timestamp_micros(F.min("first.t")).alias("start_time"),
        F.timestamp_micros(F.max("last_t")).alias("end_time"),
        *[F.sum(c).alias(c) for c in sums],
        *[F.max(c).alias(c) for c in ("rst_lo", "rst_hi", "synack_lo", "synack_hi")],
    )
    src_is_lo = F.col("first.from_lo")

    def by_side(lo_col: str, hi_col: str, other: bool) -> Column:
        # Picks the value of the source's side, or of the other side.
        pick_lo = ~src_is_lo if other else src_is_lo
        return F.when(pick_lo, F.col(lo_col)).otherwise(F.col(hi_col))

    other_sent = by_side("sent_lo", "sent_hi", other=True)
    other_rst = by_side("rst_lo", "rst_hi", other=True)
    other_synack = by_side("synack_lo", "synack_hi", other=True)
    flag = (
        F.when(F.col("protocol") != "tcp", F.lit("SF"))
        .when(other_sent == 0, F.lit("S0"))
        .when(other_rst & ~other_synack, F.lit("REJ"))
        .otherwise(F.lit("SF"))
    )
    lookup = F.broadcast(
        port_services.select(
            F.col("port").alias("dst_port"), F.col("protocol"), F.col("service")
        ).dropDuplicates(["dst_port", "protocol"])
    )
    source, target = (F.when(side, F.col("lo")).otherwise(F.col("hi")) for side in (src_is_lo, ~src_is_lo))
    out = conns.select(
        F.col("first.packet_id").alias("conn_id"),
        "start_time",
        "end_time",
        "protocol",
        source["ip"].alias("src_ip"),
        source["port"].cast("int").alias("src_port"),
        target["ip"].alias("dst_ip"),
        target["port"].cast("int").alias("dst_port"),
        flag.alias("flag"),
        seconds_between(F.col("end_time"), F.col("start_time")).alias("duration"),
        by_side("bytes_lo", "bytes_hi", other=False).cast("bigint").alias("src_bytes"),
        by_side("bytes_lo", "bytes_hi", other=True).cast("bigint").alias("dst_bytes"),
        F.when(F.col("lo") == F.col("hi"), 1).otherwise(0).alias("land"),
        F.col("wrong_fragment").cast("int").alias("wrong_fragment"),
        F.col("urgent").cast("int").alias("urgent"),
        (F.col("sent_lo") + F.col("sent_hi")).alias("packets"),
    )
    # The lookup is a fixed table of well-known ports, so broadcasting it is safe.
    return (
        out.join(lookup, ["dst_port", "protocol"], "left")
        .withColumn("service", F.coalesce(F.col("service"), F.lit("other")))
        .select(*CONNECTION_COLUMNS)
    )


# Labels and connections meet within spans of so many seconds.
LABEL_BUCKET_SECONDS = 600


def label_connections(conns: DataFrame, flow_labels: DataFrame, bucket_seconds: int = LABEL_BUCKET_SECONDS) -> DataFrame:
    """(conn_id, start_time, flow_id, attack_type, label) for every connection.

    A label fits if it names the connection's protocol and its two ends, in
    either order, and the connection starts between the flow's first and last
    packet. Of several, the one with the smallest flow_id counts; without any,
    the last three columns are null. Undecided labels never count.

    Ends and time buckets are matched by an equality join, each label standing
    in every bucket that its flow touches. So two hosts that talk all the time
    do not meet in one task, and no two rows are compared that lie far apart."""
    span = bucket_seconds * MICROS_PER_SECOND

    def bucket(time: str) -> Column:
        return F.floor(F.unix_micros(time) / span)

    def ends(one: Column, other: Column) -> list[Column]:
        return [F.least(one, other).alias("lo"), F.greatest(one, other).alias("hi")]

    labels = flow_labels.filter(F.col("attack_type").isNotNull()).select(
        "protocol",
        *ends(_endpoint("client_ip", "client_port"), _endpoint("server_ip", "server_port")),
        F.explode(F.sequence(bucket("first_seen"), bucket("last_seen"))).alias("bucket"),
        "first_seen",
        "last_seen",
        F.struct("flow_id", "attack_type").alias("found"),
    )
    keyed = conns.select(
        "conn_id", "start_time", "protocol", *ends(_endpoint("src_ip", "src_port"), _endpoint("dst_ip", "dst_port")), bucket("start_time").alias("bucket")
    )
    fits = [keyed[c] == labels[c] for c in ("protocol", "lo", "hi", "bucket")] + [F.col("start_time").between(F.col("first_seen"), F.col("last_seen"))]
    return (
        keyed.join(labels, fits, "left")
        .groupBy("conn_id", "start_time")
        .agg(F.min("found").alias("found"))
        .select("conn_id", "start_time", "found.*", F.when(F.col("found.attack_type") == "normal", 0.0).when(F.col("found").isNotNull(), 1.0).alias("label"))
    )


def _with_halo(df: DataFrame, t: str, bucket_micros: int, reach_micros: int) -> DataFrame:
    """Each row in its own time bucket, plus a copy in the next bucket when it
    lies within ``reach`` of that bucket's start. The copies come from one
    generator over the rows, not a second pass."""
    own = F.floor(F.col(t) / bucket_micros)
    in_tail = F.col(t) - own * bucket_micros >= bucket_micros - reach_micros
    targets = F.when(
        in_tail,
        F.array(F.struct(own.alias("b"), F.lit(True).alias("h")), F.struct((own + 1).alias("b"), F.lit(False).alias("h"))),
    ).otherwise(F.array(F.struct(own.alias("b"), F.lit(True).alias("h"))))
    return (
        df.withColumn("_copy", F.explode(targets))
        .withColumn("bucket", F.col("_copy.b"))
        .withColumn("home", F.col("_copy.h"))
        .drop("_copy")
    )


def with_time_traffic_features(
    conns: DataFrame, window_seconds: int = 2, bucket_seconds: int = 60
) -> DataFrame:
    """Adds the nine features over connections that started in the past two
    seconds (the current one and ties included) to the same host (H), the
    same service (S), or both."""
    reach = window_seconds * MICROS_PER_SECOND
    bucket = max(bucket_seconds, window_seconds) * MICROS_PER_SECOND
    rows = _with_halo(
        conns.withColumn("_t", F.unix_micros("start_time"))
        .withColumn("_s0", (F.col("flag") == "S0").cast("int"))
        .withColumn("_rej", (F.col("flag") == "REJ").cast("int")),
        "_t",
        bucket,
        reach,
    )

    def frame(*keys: str):
        return Window.partitionBy(*keys, "bucket").orderBy("_t").rangeBetween(-reach, 0)

    host, service, both = frame("dst_ip"), frame("service"), frame("dst_ip", "service")
    rows = (
        rows.withColumn("count", F.count(F.lit(1)).over(host))
        .withColumn("_h_s0", F.sum("_s0").over(host))
        .withColumn("_h_rej", F.sum("_rej").over(host))
        .withColumn("srv_count", F.count(F.lit(1)).over(service))
        .withColumn("_s_s0", F.sum("_s0").over(service))
        .withColumn("_s_rej", F.sum("_rej").over(service))
        .withColumn("_both", F.count(F.lit(1)).over(both))
        .filter(F.col("home"))
    )
    same = F.col("_both") / F.col("count")
    return rows.select(
        *conns.columns,
        "count",
        "srv_count",
        (F.col("_h_s0") / F.col("count")).alias("serror_rate"),
        (F.col("_s_s0") / F.col("srv_count")).alias("srv_serror_rate"),
        (F.col("_h_rej") / F.col("count")).alias("rerror_rate"),
        (F.col("_s_rej") / F.col("srv_count")).alias("srv_rerror_rate"),
        same.alias("same_srv_rate"),
        (F.lit(1.0) - same).alias("diff_srv_rate"),
        (F.lit(1.0) - F.col("_both") / F.col("srv_count")).alias("srv_diff_host_rate"),
    )


# Positions per bucket of the host-based frames; each bucket also holds the
# previous bucket's last rows, so no trailing frame crosses a bucket.
HOST_BUCKET_SPAN = 1000


def with_host_traffic_features(conns: DataFrame, last: int = 100) -> DataFrame:
    """Adds the ten features over the destination host's last ``last``
    connections (ordered by start time, then conn_id), and over the
    service's last ``last`` connections for the host-diversity rate.

    Positions within each host and each service are numbered without
    gathering a host or service in one task; the trailing frames then run
    over buckets of positions, each with its predecessors as a halo."""
    back = last - 1
    base = (
        conns.withColumn("_t", F.unix_micros("start_time"))
        .withColumn("_s0", (F.col("flag") == "S0").cast("int"))
        .withColumn("_rej", (F.col("flag") == "REJ").cast("int"))
    )
    base = positions_within(base, ["dst_ip"], "_t", "conn_id", "_r")
    base = positions_within(base, ["service"], "_t", "conn_id", "_q")

    def frame(position: str, *keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy(position).rangeBetween(-back, 0)

    by_host = with_halo_buckets(base, "_r", HOST_BUCKET_SPAN, back, "_rb", "_home")
    host_w = frame("_r", "dst_ip", "_rb")
    host_srv_w = frame("_r", "dst_ip", "_rb", "service")
    host_port_w = frame("_r", "dst_ip", "_rb", "src_port")
    by_host = (
        by_host.withColumn("dst_host_count", F.count(F.lit(1)).over(host_w))
        .withColumn("_h_s0", F.sum("_s0").over(host_w))
        .withColumn("_h_rej", F.sum("_rej").over(host_w))
        .withColumn("dst_host_srv_count", F.count(F.lit(1)).over(host_srv_w))
        .withColumn("_hs_s0", F.sum("_s0").over(host_srv_w))
        .withColumn("_hs_rej", F.sum("_rej").over(host_srv_w))
        .withColumn("_hp", F.count(F.lit(1)).over(host_port_w))
        .filter(F.col("_home"))
        .drop("_rb", "_home")
    )
    by_service = with_halo_buckets(by_host, "_q", HOST_BUCKET_SPAN, back, "_qb", "_home")
    svc_w = frame("_q", "service", "_qb")
    svc_host_w = frame("_q", "service", "_qb", "dst_ip")
    rows = (
        by_service.withColumn("_svc", F.count(F.lit(1)).over(svc_w))
        .withColumn("_svc_same_host", F.count(F.lit(1)).over(svc_host_w))
        .filter(F.col("_home"))
    )
    n, ns = F.col("dst_host_count"), F.col("dst_host_srv_count")
    same = ns / n
    return rows.select(
        *conns.columns,
        "dst_host_count",
        "dst_host_srv_count",
        same.alias("dst_host_same_srv_rate"),
        (F.lit(1.0) - same).alias("dst_host_diff_srv_rate"),
        (F.col("_hp") / n).alias("dst_host_same_src_port_rate"),
        ((F.col("_svc") - F.col("_svc_same_host")) / F.col("_svc")).alias("dst_host_srv_diff_host_rate"),
        (F.col("_h_s0") / n).alias("dst_host_serror_rate"),
        safe_ratio(F.col("_hs_s0"), ns).alias("dst_host_srv_serror_rate"),
        (F.col("_h_rej") / n).alias("dst_host_rerror_rate"),
        safe_ratio(F.col("_hs_rej"), ns).alias("dst_host_srv_rerror_rate"),
    )


def time_traffic_features(conns: DataFrame) -> DataFrame:
    return with_time_traffic_features(conns).select("conn_id", *TIME_FEATURES)


def host_traffic_features(conns: DataFrame) -> DataFrame:
    return with_host_traffic_features(conns).select("conn_id", *HOST_FEATURES)


def with_traffic_features(conns: DataFrame) -> DataFrame:
    """Adds both kinds of traffic features to stored connections, each found from
    the few columns it needs. The others are only shuffled to join them."""
    return conns.join(time_traffic_features(conns), "conn_id").join(host_traffic_features(conns), "conn_id")


def scan_suspects(conns: DataFrame, min_targets: int = 20) -> DataFrame:
    """Sources whose rejected or unanswered connections reach many distinct
    (host, port) targets within one UTC hour."""
    from flowwatch.functions.columns import utc_floor

    probes = conns.filter(F.col("flag").isin("REJ", "S0")).withColumn(
        "hour_start", utc_floor(F.col("start_time"), 3600)
    )
    return (
        probes.groupBy("src_ip", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("probes"),
            F.countDistinct("dst_ip", "dst_port").alias("targets"),
            F.countDistinct("dst_ip").alias("hosts"),
        )
        .filter(F.col("targets") >= min_targets)
    )

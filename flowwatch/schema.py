"""Names and fixed values shared by every job.

The connection record carries 38 numeric traffic features. Their names and
their order define the model's feature vector, for training and for scoring
alike, so they are kept in one place.
"""

from __future__ import annotations

# The 38 connection features, in feature-vector order.
FEATURES: tuple[str, ...] = (
    "duration",
    "src_bytes",
    "dst_bytes",
    "land",
    "wrong_fragment",
    "urgent",
    "hot",
    "num_failed_logins",
    "logged_in",
    "num_compromised",
    "root_shell",
    "su_attempted",
    "num_root",
    "num_file_creations",
    "num_shells",
    "num_access_files",
    "num_outbound_cmds",
    "is_host_login",
    "is_guest_login",
    "count",
    "srv_count",
    "serror_rate",
    "srv_serror_rate",
    "rerror_rate",
    "srv_rerror_rate",
    "same_srv_rate",
    "diff_srv_rate",
    "srv_diff_host_rate",
    "dst_host_count",
    "dst_host_srv_count",
    "dst_host_same_srv_rate",
    "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate",
    "dst_host_srv_diff_host_rate",
    "dst_host_serror_rate",
    "dst_host_srv_serror_rate",
    "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate",
)

# Features that come from one connection's packet headers.
BASIC_FEATURES: tuple[str, ...] = FEATURES[0:6]
# Features over connections of the past two seconds.
TIME_FEATURES: tuple[str, ...] = FEATURES[19:28]
# Features over the destination host's last hundred connections.
HOST_FEATURES: tuple[str, ...] = FEATURES[28:38]
# The 25 features that packet headers alone can give.
HEADER_FEATURES: tuple[str, ...] = BASIC_FEATURES + TIME_FEATURES + HOST_FEATURES

# Class names by numeric label: normal is 0, anomaly is 1, whatever the class
# frequencies, so that reports never invert.
CLASS_NAMES: tuple[str, str] = ("normal", "anomaly")

# Attack types and the attack category each belongs to.
ATTACK_CATEGORY: dict[str, str] = {
    "normal": "normal",
    "syn_flood": "dos",
    "udp_flood": "dos",
    "icmp_flood": "dos",
    "port_scan": "probe",
    "host_sweep": "probe",
    "pw_guess": "r2l",
    "file_drop": "r2l",
    "root_escalate": "u2r",
}

# Columns a landed feed file must name in its header, besides the features.
FEED_KEY_COLUMNS: tuple[str, ...] = ("conn_id", "event_time", "service")
# The standard column order of a landed feed file.
FEED_STANDARD_ORDER: tuple[str, ...] = FEED_KEY_COLUMNS + FEATURES + ("status",)

# Default seed for every randomised estimator.
SEED = 42

"""Constants of the scoring job, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings of the risk model.

    ``num_trees``, ``max_depth``, ``min_rows_per_leaf``, ``feature_subset``,
    ``sample_rate`` and ``seed`` are the model's settings; ``max_bins`` is
    MLlib's histogram resolution for continuous features. ``max_memory_mb``
    and ``cache_node_ids`` only change how fitting runs: a larger statistics
    budget splits more nodes per pass over the data, and cached node ids
    (checkpointed every ten passes) spare shipping the growing trees.
    """

    num_trees: int = 300
    max_depth: int = 20
    min_rows_per_leaf: int = 5
    feature_subset: str = "sqrt"
    sample_rate: float = 0.8
    impurity: str = "gini"
    seed: int = 42
    max_bins: int = 32
    max_memory_mb: int = 1024
    cache_node_ids: bool = True
    # Tasks that hold the training rows. Bootstrap samples follow the
    # partitioning, so a fixed number gives the same forest on any cluster.
    partitions: int = 16


@dataclass(frozen=True)
class RiskConfig:
    """Parameters shared by the feature, model and report jobs."""

    # Currency code of the home bank; anything else (null included) is foreign.
    home_currency: str = "TWD"
    # Account-type code of the home bank.
    home_type: int = 1
    # Width in days of the "recent" window, ending on the data set's last day.
    recent_days: int = 30
    # Class-1 probability at or above which an account is labelled risky.
    threshold: float = 0.3
    # Number of features reported by importance.
    top_k: int = 15
    # Number of accounts in the alert-money leader board.
    leaders: int = 20
    # Quartiles reported per side.
    quantiles: tuple = (0.25, 0.5, 0.75)
    # Share of all legs from which an account counts as a hub.
    hub_share: float = 0.005
    # Transfer ends of one account that a single task may gather; those of a
    # busier account are spread over tasks.
    gathered_legs: int = 50_000
    # Pass-through bursts: window width in days, fewest distinct senders in a
    # window, most outflows that carry the money on, and the least share of
    # the inflow those outflows must carry.
    burst_days: int = 3
    burst_min_senders: int = 5
    burst_max_outflows: int = 3
    burst_pass_share: float = 0.8
    # Held-out evaluation: one bucket of this many, chosen by a hash of the id.
    holdout_buckets: int = 5
    # Unflagged accounts that a model learns from, about: more are thinned out
    # by a hash of their id, and flagged ones all stay. None keeps every account.
    training_negatives: int | None = None
    # Past days on which accounts are looked at, and how many days later a flag counts.
    snapshot_days: tuple = (30, 60, 90)
    warning_days: int = 30
    forest: ForestParams = field(default_factory=ForestParams)


DEFAULT_CONFIG = RiskConfig()

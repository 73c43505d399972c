"""Defaults of the jobs' parameters: the time that splits earlier from later loads, the draws' seed, the clock, and the
load days that a replay runs one by one."""

CUT_TIME = "2025-07-01 00:00:00"
SEED = 42
FRESHNESS_NOW = "2026-01-01 12:00:00"
REPLAY_DAYS = 5
BATCH_TIME = "2026-01-02 02:00:00"

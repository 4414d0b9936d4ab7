"""Training and scoring datasets: spines, feature joins, splits and snapshots."""

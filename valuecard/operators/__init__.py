"""DataFrame operators the jobs are built from: ordering-aware reductions, positions and
ranks, quantiles, scaling and grouped means."""

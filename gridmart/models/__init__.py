"""Fitted models: validation ranges, demand, outage duration and cause, and feeder benchmarks."""

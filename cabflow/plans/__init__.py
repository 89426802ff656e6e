"""End-to-end plans: warehouse build, monthly loads, incremental fact."""

"""Statistical models fitted and applied in Spark; only parameters are collected to the driver."""

"""Jobs and queries of the racing lakehouse, each a Spark DataFrame plan."""

"""How much a query shuffles, from the counters of its own plan."""


def shuffled_bytes(spark, frame):
    """Bytes that all shuffles of a query wrote, before compression; ``frame`` must not have a plan yet."""
    def written(node):
        below, own = node.children(), node.metrics().apply("dataSize").value() if node.nodeName() == "Exchange" else 0
        return own + sum(written(below.apply(k)) for k in range(below.size()))

    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan hides its shuffles in stages
    try:
        frame.collect()
        return written(frame._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)

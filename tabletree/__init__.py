"""Decision-tree classification of large tables on Apache Spark."""

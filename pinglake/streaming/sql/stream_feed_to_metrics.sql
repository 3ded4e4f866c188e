SELECT * FROM ${feed_to_metrics}

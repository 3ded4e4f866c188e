SELECT * FROM ${service_metrics}

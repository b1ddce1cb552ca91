"""Load models: feature table, time split, tree ensembles, clustering, anomalies, attributions."""

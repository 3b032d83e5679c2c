"""Models trained on the Silver layer. Training is distributed; only the fitted parameters leave the cluster."""

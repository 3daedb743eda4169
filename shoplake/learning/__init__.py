"""Models trained on the clickstream: prediction, recommendation, segmentation and anomaly detection."""

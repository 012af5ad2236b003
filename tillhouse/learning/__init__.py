"""Machine learning models trained on the shop's data with MLlib or plain aggregations.

Each model keeps its training and evaluation data separate and returns the ground truth, where available,
alongside the prediction.
"""

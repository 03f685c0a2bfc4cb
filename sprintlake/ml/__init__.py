"""Feature engineering, training and scoring for the severity, duration, risk and sales models, built on Spark ML.

Each model's module has a ``train`` function that returns a :class:`~sprintlake.ml.model.TrainedModel`, and a
``predict`` function that falls back to rule-based predictions when no model is available.
"""

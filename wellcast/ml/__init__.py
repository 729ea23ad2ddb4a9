"""Machine learning stages for ``pyspark.ml``, with tools for model evaluation and explainability."""

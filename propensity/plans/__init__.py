"""Predefined jobs for the e-commerce tables; each takes a SparkSession and an input path."""

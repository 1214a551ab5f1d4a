"""Models trained on the archive.

Each module provides ``train``, which saves a model to a new folder, and ``score``, which needs only that folder and the
rows to score. Its ``(spark, data_dir)`` entry point runs both on a folder of the fleet's tables.
"""

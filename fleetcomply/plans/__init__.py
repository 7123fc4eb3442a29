"""Whole runs (``pipeline``) and the named jobs over a folder of tables (``queries``)."""

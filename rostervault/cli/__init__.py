"""The ``rostervault`` command-line interface."""

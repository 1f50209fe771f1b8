"""Jobs that read a ``TableStore``, run the operators and commit results."""

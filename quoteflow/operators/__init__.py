"""DataFrame -> DataFrame building blocks.  They compose with ``DataFrame.transform`` and run the
same way on batch and streaming inputs unless their docstring says otherwise."""

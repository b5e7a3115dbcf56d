"""End-to-end jobs. Each takes `Inputs` and writes its results to an output location."""

"""Library test suite. ``TEST_DATA_DIR`` points to the directory of sample city datasets."""

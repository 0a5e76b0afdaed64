"""The bronze layer: ingests published source files into raw tables, handling format drift."""

"""The main warehouse pipeline: stage JSON, build the star schema, answer the business questions."""

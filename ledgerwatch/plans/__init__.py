"""End-to-end dataflows: feature matrices, the learner, the scoring run and table-level jobs."""

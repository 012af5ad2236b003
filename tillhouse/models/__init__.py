"""Silver models that clean the bronze tables, and gold models for business reporting."""

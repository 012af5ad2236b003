"""Pipeline orchestration: the model build and the daily batch job."""

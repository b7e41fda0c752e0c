"""Composed jobs: each reads the stored tables under a root folder and returns
a DataFrame, writing report tables where the job produces one."""

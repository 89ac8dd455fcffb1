"""Writers for job outputs: report files and keyed result tables."""

"""Fleet reports over journal and CPU data: hosts, log/load correlation and root cause analysis."""

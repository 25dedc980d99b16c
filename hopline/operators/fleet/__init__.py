"""Speed, traffic and punctuality metrics from bus position reports."""

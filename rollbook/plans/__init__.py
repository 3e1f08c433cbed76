"""Job orchestration: job context, execution order and the full warehouse build."""

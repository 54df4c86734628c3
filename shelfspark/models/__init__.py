"""Models trained on sales data, for comparison with the policy's assumptions."""

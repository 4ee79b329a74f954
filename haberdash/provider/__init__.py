"""Plans for syncing the shop's catalog to the payment provider."""

SELECT seq, event_id, event_type, event_time, route FROM webhook_deliveries

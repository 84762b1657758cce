SELECT max(last_event_at) AS mark FROM load_marks WHERE feed_name = 'network'

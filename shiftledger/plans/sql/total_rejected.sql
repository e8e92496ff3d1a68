SELECT coalesce(sum(rechazada), 0)::BIGINT AS rejected_pieces FROM net_quantity

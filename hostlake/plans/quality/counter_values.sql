UNPIVOT (SELECT DISTINCT * FROM cpu_lake)
ON "user", nice, system, idle, iowait, irq, soft_irq, steal INTO NAME counter VALUE value
